"""Text corpus preparation for language model training: filtering, scanning, tokenizing and archiving."""
