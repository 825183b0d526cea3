"""Entry point for ``python -m sondera`` and for ``spark-submit``."""

from sondera.cli import main

if __name__ == "__main__":
    main()
