"""Entry point for ``python -m revledger``, also usable as a ``spark-submit`` script."""

from revledger.cli.arguments import main

if __name__ == "__main__":
    main()
