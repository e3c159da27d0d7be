"""Entry point for ``python -m tieout`` and ``spark-submit``."""

from tieout.cli import main

if __name__ == "__main__":
    main()
