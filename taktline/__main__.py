"""Entry point for ``python -m taktline`` and ``spark-submit``."""

from taktline.cli import main

if __name__ == "__main__":
    main()
