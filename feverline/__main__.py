"""Entry point for ``python -m feverline`` and ``spark-submit``."""

from feverline.cli import main

if __name__ == "__main__":
    main()
