"""Tests of the operators that prepare text corpora."""
