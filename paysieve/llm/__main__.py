"""Entry point for the corpus CLI: `python -m paysieve.llm` or `spark-submit paysieve/llm/__main__.py`."""

from paysieve.llm.cli import main

if __name__ == "__main__":
    main()
