"""Preparation of text corpora for training language models, one module per operator.

Every operator takes and returns DataFrames, works on whole texts and keeps
its intermediate tables in the shared folder named by ``spark.checkpoint.dir``.
"""

from tallymatch.shipping import ship_with_tasks

ship_with_tasks(__name__)
