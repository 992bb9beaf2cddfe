"""Entry point for ``python -m tenderlens`` and for ``spark-submit``."""

from tenderlens.cli import main

if __name__ == "__main__":
    main()
