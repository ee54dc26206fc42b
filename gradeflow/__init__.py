"""gradeflow: exam-results analytics on Apache Spark.

The package turns result cards and stored marks into grades, semester and
cumulative grade averages, classes, ranks and report tables for every cohort in
one distributed job; reconciles results with the student roster; keeps a
versioned grade history; and ranks syllabus subjects by difficulty with MLlib.

Layout:

* ``functions`` - Column expressions shared by the operators (text, grading).
* ``sources``   - readers and writers (tables, documents, reports, history).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - named queries over a folder of tables, and end-to-end jobs.
* ``streaming`` - incremental grading and live monitors.
"""

__version__ = "0.1.0"
