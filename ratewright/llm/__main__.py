"""Run one operator with ``python -m ratewright.llm``, or pass this file to ``spark-submit``."""

from ratewright.llm.cli import main

main()
