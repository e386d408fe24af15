import sys

from tillslip.cli import main

sys.exit(main())
