"""rsvpflow: Spark jobs for a stream of event-RSVP JSON messages.

Read messages from a topic or landed files, parse and flatten them, archive the
detail rows, keep running counts per group and response, publish the counts as
a batch-stamped changelog, and rank the leading groups of the newest batch.
"""

__version__ = "0.1.0"
