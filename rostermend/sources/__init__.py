"""Sources and sinks: full exports, raw export files and change sets."""
