"""WARC archives with one gzip member per record: a writer that deduplicates payloads, and a splittable reader."""
