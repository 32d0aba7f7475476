"""Object tagging for photos attached to social-media posts, on Spark.

The package turns a stream (or a stored log) of post messages into three
keyed outputs: a posts table, a tags table (one row per detected object)
and a reply outbox.  Every step is a DataFrame -> DataFrame operator, so the
same code runs as a batch backfill and inside Structured Streaming.

Layout:

- ``functions``: Column helpers (box geometry, text, time) and the small
  per-row image codec used inside Arrow-batched tasks.
- ``sources``: readers for the message log, stream, fetch log and the
  detector's side files.
- ``operators``: the jobs themselves (parse, validate, fetch staging,
  decode, threshold, suppress, snap, tag, reply, sinks, pixels, inference).
- ``plans``: whole queries over a folder of input tables.
- ``streaming``: the long-running service, windows and sessions.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's code to executors along with the tasks that use it.

    Python UDFs defined here are pickled by value, so executors need no
    installed copy of the package (as with code defined in a notebook).
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
