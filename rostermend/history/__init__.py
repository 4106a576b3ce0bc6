"""Historical analysis of archived exports, the roster change feed and the command log."""
