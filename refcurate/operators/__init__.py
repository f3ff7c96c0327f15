"""DataFrame operators: cleaning, matching, reconciliation, summaries, quality, edits."""
