"""Jobs that update tables incrementally instead of running a full refresh."""
