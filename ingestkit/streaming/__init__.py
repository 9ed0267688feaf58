"""Structured Streaming loads of landing folders and watermark deduplication of scans."""
