"""reachlens: social-media analytics on Spark DataFrames.

Batch and streaming jobs that turn platform snapshot tables and raw listening
payloads into report tables: audience growth, engagement, rankings, paid ads,
campaign attribution, competitor benchmarks and social listening.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
