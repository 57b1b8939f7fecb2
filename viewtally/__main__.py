"""Entry point for ``python -m viewtally`` and for ``spark-submit``."""

from viewtally.cli import main

if __name__ == "__main__":
    main()
