"""DataFrame -> DataFrame operators. Nothing here triggers a Spark action
except the explicit existence checks named in the docstrings."""
