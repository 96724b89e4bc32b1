"""DataFrame -> DataFrame building blocks: cleaning, conforming, summaries, merges and checks."""
