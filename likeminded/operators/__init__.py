"""DataFrame transformations that can be called directly or through ``DataFrame.transform``.

*Ratings* are raw ``user_id``, ``movie_id`` and ``rating`` rows, which may contain duplicates. A
*matrix* holds one valid rating per user and movie. Most operators profile their input before
choosing an execution strategy, so they scan it more than once: pass a stored table, or the result
of :func:`likeminded.workspace.materialize`.
"""
