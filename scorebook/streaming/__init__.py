"""Streaming jobs. None uses a watermark, as data arriving months late must still be processed."""
