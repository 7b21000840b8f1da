"""Jobs and reports, one package per subject area.

In each package, `queries` holds the entry points, which take a SparkSession and a directory of
extracts. The other modules hold the DataFrame transformations. The `.sql` files are independent
reference implementations in DuckDB SQL; the tests compare the results of the two.
"""
