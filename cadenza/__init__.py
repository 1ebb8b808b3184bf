"""cadenza: a Spark warehouse for music-streaming listening logs.

Raw JSON log lines and song documents are typed into two staging tables, matched by title,
artist and a duration band into a play fact table, expanded into user, song, artist and time
dimensions, validated, and answered with reports. Every step is a DataFrame plan; I/O sits at
the edges (``cadenza.sources``) and jobs that write tables live in ``cadenza.plans.etl``.
"""

__version__ = "0.1.0"
