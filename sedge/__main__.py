"""Entry point for ``python -m sedge`` and ``spark-submit``."""

from sedge.cli import main

if __name__ == "__main__":
    main()
