"""Multi-step jobs: reports, stored summaries, exports, merges and the all-questions batch."""
