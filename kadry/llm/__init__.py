"""Training-data operators: from raw documents to packed training sequences.

Each module holds one operator with a general interface (it takes DataFrames
and column names) and one thin job ``(spark, data_dir)`` that applies it to a
whole table.  Nothing else in ``kadry`` imports this subpackage.
"""
