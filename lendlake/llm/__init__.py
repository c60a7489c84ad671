"""Training-data preparation: deduplication, scanning, scoring, mixing and token files for text corpora."""
