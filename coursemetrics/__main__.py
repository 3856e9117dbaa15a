import sys

from coursemetrics.cli import main

sys.exit(main())
