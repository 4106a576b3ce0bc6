"""Scheduled jobs that read exports, write change sets and maintain tables."""
