"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the job that
applies it to a folder of tables. All of them accept null and empty texts.
"""
