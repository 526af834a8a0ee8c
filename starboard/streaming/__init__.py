"""Tables maintained incrementally with Structured Streaming.

Reviews can arrive years late and must still be counted, so these streams use no watermarks.
"""
