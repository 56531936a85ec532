"""Entry point for ``python -m sectorpulse`` and ``spark-submit``."""

from sectorpulse.cli import main

if __name__ == "__main__":
    main()
