from feedworks.cli import main

main()
