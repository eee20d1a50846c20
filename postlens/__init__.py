"""postlens: social-post analytics on Spark.

The package turns raw live messages, archived JSON lines and stored post
collections into DataFrames and runs the analyses on them: hashtag and
mention rankings, five-class sentiment scoring and shares, frequent hashtag
sets, and windowed trending over a live feed.

Layout:

* ``functions``  - column expressions (tokenising, tag packing, formatting)
* ``sources``    - readers and writers for tables, message topics and files
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - the named jobs, each taking ``(spark, data_dir)``
* ``streaming``  - Structured Streaming jobs over the live topic
"""

__version__ = "0.1.0"
