"""Run as ``python -m logweir`` or pass this file to ``spark-submit``."""

from logweir.cli import main

if __name__ == "__main__":
    main()
