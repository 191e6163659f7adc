"""Structured Streaming jobs over arriving claim lines, log lines and
broker messages.

Every job takes a checkpoint folder, so a stopped or failed run resumes
where it left off; outputs are written so that replaying a micro-batch
after a failure leaves them unchanged.
"""
