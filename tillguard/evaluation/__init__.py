"""Model evaluation and threshold selection. Inputs have ``score`` and ``label`` columns; label 1 is fraud."""
