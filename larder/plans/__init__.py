"""The jobs. Each takes a session and a source, and returns a DataFrame.

A job that writes also takes a `target`. Without one it writes to a scratch folder that lasts until the
application ends.
"""
