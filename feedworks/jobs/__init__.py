"""The entry points to deploy. Each takes a session and the places to read from and write to.

A streaming job returns its started query. Pass that to :func:`feedworks.streaming.runner.run_stream` to wait for it.
"""
