"""Structured Streaming jobs that update totals, forecasts and alerts as transactions arrive.

Each job takes a stream of the transaction log and returns a writer, so the caller sets the trigger
and starts the query. All jobs resume from their checkpoint without losing or duplicating rows.
"""
