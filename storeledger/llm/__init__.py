"""Operators for preparing language-model training data.

Every operator takes DataFrames of documents (an id column and a text column)
and runs as Spark jobs.  Text is scanned in Arrow batches with numpy; anything
that has to meet across documents meets in Spark shuffles.  The functions in
``storeledger.llm.reports`` apply the operators to a folder of tables.

Workers need this package, pyarrow and numpy on their Python path.  Results
that are read more than once are written below ``spark.checkpoint.dir``.
"""
