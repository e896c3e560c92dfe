"""Tests for the training-data operators and the corpus pipeline."""
