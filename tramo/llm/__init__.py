"""Operators that turn a document corpus into training data for language models.

Importing this package lets its Python code run on executors that have no
installed copy of the library.
"""

from tramo.operators.udfs import ship_package

ship_package()
