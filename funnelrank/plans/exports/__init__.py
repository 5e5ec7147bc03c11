"""Jobs that write and deliver offline conversions."""
