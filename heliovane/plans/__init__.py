"""Batch jobs. Each takes ``(spark, data)`` and keyword options, and returns its result as a DataFrame.

``data`` is the input table directory, or an :class:`heliovane.sources.inputs.Inputs` that specifies other sources.
"""
