"""Operations for preparing language-model training data at cluster scale.

Each module holds one operation over a table of texts or vectors.  Work inside
a task is done on whole Arrow batches with numpy; Spark partitions, shuffles
and joins the rows.
"""
