"""Text preparation for language-model training data: filtering, linking, counting, packing."""
