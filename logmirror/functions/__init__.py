"""Column and array functions: time buckets, byte codecs, gzip, strict JSON, offset bitmaps and greedy packing."""
