"""Models trained on help-desk decisions and the results of previous runs."""
