"""Entry point for ``python -m cartwake.llm`` and ``spark-submit cartwake/llm/__main__.py``."""

from cartwake.llm.cli import main

if __name__ == "__main__":
    main()
