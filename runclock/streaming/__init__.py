"""Jobs that update tables incrementally from streams or periodic batch loads of log lines."""
