"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator with its own interface; ``queries`` holds the
jobs that apply the operators to stored tables.
"""
