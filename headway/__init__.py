"""headway: collision-risk analytics for highway vehicle trajectories on Apache Spark.

Recorded vehicle tracks (one CSV line per vehicle and video frame) are typed and validated,
summarised per vehicle after trimming time-to-collision outliers, published as JSON messages,
scored for collision risk by a streaming job and appended to an alert table by a second one.

Every step is a DataFrame-to-DataFrame function built from Spark's built-in expressions, so the
same code runs on a batch DataFrame or a streaming one, and Catalyst plans all of it.
"""

__version__ = "0.1.0"
