import logging
import sys

from haulcast.cli import main
from haulcast.events import LOGGER

if __name__ == "__main__":
    LOGGER.addHandler(logging.StreamHandler(sys.stdout))
    sys.exit(main())
