"""Entry point for ``python -m heliovane`` and for ``spark-submit``."""

from heliovane.cli import main

main()
