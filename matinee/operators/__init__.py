"""DataFrame transformations that make up the recommender pipelines.

An operator may read an input more than once, so pass it materialized tables rather than long lazy
plans (see ``FilmData.stored``).
"""
