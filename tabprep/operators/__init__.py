"""DataFrame -> DataFrame operators.  Compose them with ``df.transform``."""
