"""Cleaning and preparing text corpora for training language models."""
