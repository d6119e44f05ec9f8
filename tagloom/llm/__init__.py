"""Preparing text for training language models: quality, duplicates, personal
data, licences, mixing and token ids, each as a job over whole tables."""
