"""Text-corpus operators for preparing training data: scoring, cleaning, matching, packing."""
