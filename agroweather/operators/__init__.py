"""``DataFrame -> DataFrame`` transforms that chain with ``DataFrame.transform``."""
