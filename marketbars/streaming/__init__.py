"""Structured Streaming jobs.

These jobs use no watermark, because corrections must be applied however late they arrive. Each job stores
its checkpoint alongside its tables under one output folder, and resumes from that checkpoint on restart.
"""
