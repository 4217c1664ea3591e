"""Entry point for ``python -m keymend`` and ``spark-submit``."""

from keymend.cli import main

if __name__ == "__main__":
    main()
