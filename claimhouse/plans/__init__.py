"""Batch jobs that load the warehouse: sources to Bronze, Bronze to Silver and Silver to Gold.

Every job writes its data before recording its progress, so it is always safe to rerun after an interruption.
"""
