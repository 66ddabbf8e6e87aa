"""Text, page and vector jobs that prepare corpora for language-model training.

Every operator takes DataFrames and returns DataFrames.  ``jobs`` holds the entry
points that read whole tables below a root folder.
"""
